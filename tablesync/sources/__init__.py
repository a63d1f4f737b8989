"""Sources and sinks: tables, landed change files, bulk-load files, exports, stage, warehouse."""
