"""Reports for curators on an archive's data quality, contents, links and history."""
