TRY_CAST(regexp_extract(${text}, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INTEGER)
