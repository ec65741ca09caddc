"""Reading and writing tables: landed responses, the vacancy store, statistics."""
