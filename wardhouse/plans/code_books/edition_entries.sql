SELECT edition_id, row_index, drg, long_description, mdc, drg_type FROM code_book_row WHERE edition_id IS NOT NULL
