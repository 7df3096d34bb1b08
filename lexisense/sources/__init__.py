"""Table schemas and readers, review and export parsing, table writers and JDBC."""
