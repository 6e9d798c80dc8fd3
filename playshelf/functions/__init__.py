"""Native Spark column expressions for JSON parsing, dates and text formatting."""
