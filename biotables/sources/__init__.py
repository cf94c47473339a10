"""Sources: landed API pages, workbook files and the paged web service."""
