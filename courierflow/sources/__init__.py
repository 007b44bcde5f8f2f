"""Sources and sinks: raw log exports, derived tables, keyed JSON and text outputs."""
