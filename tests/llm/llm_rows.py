"""Rows that every text operator has to take."""

# Made up for the tests: odd rows that every operator has to take.
ODD_ROWS = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (None, "no id but some text here"), (6, "same words again " * 3),
    (6, "same words again " * 3), (8, "long " * 40_000), (9, "é日本 \u00a0x\x1cy  ½ <|endoftext|> end"),
]
