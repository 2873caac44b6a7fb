-- The DRG dimension.
SELECT code, description, mdc_code, type FROM code_book_entry WHERE edition_id IS NULL
