"""The jobs: reports, checks, customer history, keyed-table loads and the ETL."""
