-- DuckDB counts edits in bytes, so each code point of the pair first gets a one-byte stand-in.
[
    levenshtein(
        array_to_string([chr(list_position(alphabet, x)) FOR x IN string_split(${one}, '')], ''),
        array_to_string([chr(list_position(alphabet, x)) FOR x IN string_split(${other}, '')], ''))
    FOR alphabet IN [list_distinct(string_split(${one} || ${other}, ''))]
][1]
