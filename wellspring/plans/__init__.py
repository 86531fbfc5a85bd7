"""Jobs of ``(spark, tables_dir)``: read the landed tables, run the operators.

Each job returns a DataFrame and leaves execution to the caller, except
where publishing is part of its definition (a written, validated table).
"""
