SELECT product_id,
       nullif(regexp_extract(product_name, '[A-Za-z]{2}-[0-9]{3}'), '') AS model_code,
       nullif(concat_ws(' ', nullif(brand, ''), nullif(subcategory, ''), model_code), '') AS label
FROM dim_product
