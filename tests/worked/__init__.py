"""Hand-computed test cases on synthetic rows covering nulls, ties and boundary values.

Each public function is named after a query and returns its input tables and expected rows.
"""
