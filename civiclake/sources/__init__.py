"""Sources and sinks: raw source tables, paged API pages, cursor state, landing files, layer tables."""
