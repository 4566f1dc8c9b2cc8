WITH parts AS (SELECT table_name, e.key, e.value FROM readable_stores, json_each(metadata) e),
described AS (
    SELECT a.table_name, left(a.key, -8) AS name, a.value AS layout, b.value AS notes,
           @text(a.value, '$.dtype') AS dtype,
           list_transform(@elements(a.value, '$.shape'), lambda n: @integer(n, '$')) AS shape
    FROM parts a
    LEFT JOIN parts b ON b.table_name = a.table_name AND b.key = left(a.key, -8) || '/.zattrs'
    WHERE ends_with(a.key, '/.zarray')
)
SELECT *, @texts(notes, '$._ARRAY_DIMENSIONS') AS dims,
       try_cast(regexp_extract(dtype, '\d+$') AS HUGEINT) * if(contains(dtype, 'U'), 4, 1)
           AS item_size,
       CASE WHEN shape IS NOT NULL THEN try(
           list_reduce(list_sort(shape::HUGEINT[] || [item_size]), lambda a, b: a * b)::BIGINT
       ) END AS nbytes,
       @number(layout, '$.fill_value') AS fill_value,
       @attribute(notes, '$.units') AS units,
       @attribute(notes, '$.data_product_identifier') AS product_id
FROM described
