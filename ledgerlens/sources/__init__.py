"""Raw tables: schemas and load rules, positioned raw reads, text and CSV coercion."""
