"""Sales, customer, product and inventory reports. Each takes model DataFrames, stored or computed on demand."""
