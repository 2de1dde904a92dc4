"""Reading input tables, the lake's layers and histories, CSV copies and file steps."""
