SELECT table_name, name, dtype, shape, dims, nbytes, fill_value, units, product_id
FROM store_variables
