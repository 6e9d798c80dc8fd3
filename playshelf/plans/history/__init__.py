"""Jobs that span multiple loads: table merges, diffs, validity periods and archives."""
