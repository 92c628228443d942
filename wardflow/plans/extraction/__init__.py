"""ETL from raw monitor records to stored vitals."""
