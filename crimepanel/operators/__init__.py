"""DataFrame operators: harmonization, filters, rollups, enrichment, quality and audit."""
