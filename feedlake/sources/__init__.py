"""Reading the warehouse's inputs and writing its tables."""
