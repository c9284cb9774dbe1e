"""Data quality audits for records lost, misparsed or stored under the wrong name at ingestion."""
