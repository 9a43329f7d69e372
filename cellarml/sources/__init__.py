"""Reading and writing: typed tables, delimited text, raw uploads, output folders."""
