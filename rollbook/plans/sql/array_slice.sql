SELECT uuid, piece AS lost_piece FROM (${plans/string_split}) WHERE piece_number > 4
