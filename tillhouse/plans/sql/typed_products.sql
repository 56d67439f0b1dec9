-- Every raw product row with its parsed price, and whether its description is a stock-room note.
SELECT
    * EXCLUDE (number),
    CASE WHEN isfinite(number) THEN number + 0 END AS price,
    coalesce(
        lower(trim(description, ' ')) IN (
            'check', 'damaged', 'found', 'adjustment', 'amazon', 'dotcom', 'wet damaged',
            'wet/rusty', 'stock check'
        ),
        false
    ) AS is_note
FROM (
    SELECT
        *,
        try_cast(regexp_extract(
            unit_price, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
        ) AS DOUBLE) AS number
    FROM bronze_products
)
