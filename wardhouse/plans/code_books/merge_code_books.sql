SELECT code, description, mdc_code, type, edition_id
FROM code_book_entry
WHERE code IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY code ORDER BY edition_id IS NULL, issued_at DESC, edition_id DESC, file_name DESC, row_index DESC
)
