-- All rows of each configured series' newest snapshot.
SELECT s.*, frequency
FROM typed_snapshots s JOIN series_config ON code = series_code AND name = series_name
QUALIFY rank() OVER (
    PARTITION BY series_code ORDER BY file_modified_at DESC, extraction_timestamp DESC) = 1
