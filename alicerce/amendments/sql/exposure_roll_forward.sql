-- The whole book is rebuilt for both ends of every day.
WITH ends AS (
    SELECT DISTINCT changed_at::DATE AS book_date, unnest([0, 1]) AS days_back FROM proposal_updates
), deciding AS (
    SELECT * FROM ends JOIN proposal_updates ON changed_at::DATE <= book_date - days_back
    QUALIFY row_number() OVER (
        PARTITION BY book_date, days_back, id_proposta ORDER BY changed_at DESC, update_id DESC) = 1
), books AS (
    SELECT * FROM deciding WHERE change_type = 'upsert'
    UNION ALL BY NAME
    SELECT * FROM (FROM ends, proposals)
    ANTI JOIN deciding USING (book_date, days_back, id_proposta)
), positions AS (
    SELECT book_date, regiao_incc, id_proposta,
           sum(loan) FILTER (days_back = 1) AS opening, sum(loan) FILTER (days_back = 0) AS closing
    FROM (SELECT *, coalesce(valor_financiamento_pretendido, 0)::TEXT::DECIMAL(30, 10) AS loan
          FROM books)
    WHERE id_proposta IS NOT NULL AND vgv > 0 AND custo_construcao > 0
    GROUP BY ALL
)
SELECT book_date, regiao_incc,
       coalesce(sum(opening), 0)::DOUBLE AS opening_loans,
       coalesce(sum(closing) FILTER (opening IS NULL), 0)::DOUBLE AS added_loans,
       coalesce(sum(opening) FILTER (closing IS NULL), 0)::DOUBLE AS removed_loans,
       coalesce(sum(closing - opening), 0)::DOUBLE AS amended_loans,
       coalesce(sum(closing), 0)::DOUBLE AS closing_loans
FROM positions GROUP BY ALL
