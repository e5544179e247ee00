"""Reading raw tables and workbook cell grids; exporting tables as CSV."""
