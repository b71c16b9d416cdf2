"""Jobs: extract, curated build, backfill, publishing, reports, and ready-to-run queries."""
