SELECT * FROM merge_fct_sales
