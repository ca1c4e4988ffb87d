"""Sources and sinks: landed JSON records, named tables, splits and the report."""
