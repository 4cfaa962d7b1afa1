"""Sources and sinks: workbooks, manually maintained sheets, the landing directory, the raw zone and the warehouse."""
