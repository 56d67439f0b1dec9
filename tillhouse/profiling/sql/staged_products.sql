-- The raw product rows that are left at each stage of cleaning.
-- uses: typed_products
SELECT 'raw' AS stage, * FROM typed_products
UNION ALL SELECT 'described', * FROM typed_products WHERE description IS NOT NULL
UNION ALL SELECT 'usable', * FROM typed_products WHERE description IS NOT NULL AND NOT is_note
