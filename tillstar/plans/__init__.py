"""Jobs that read and write the warehouse: staging, feed ingestion, star
builds and the reports over the star."""
