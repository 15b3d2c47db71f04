{{revised_rows}}
