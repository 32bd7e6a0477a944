"""Data quality reports for the raw tables and audits of the tables derived from them."""
