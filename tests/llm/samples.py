"""Odd texts that every operator must handle. All are made up for the tests."""

LONG = "word another third " * 3000
ODD_TEXTS = [None, "", " \n\t ", "one", "one two three", "One TWO three", "Größe über Straße. " * 5, "a b ́c 日本語 🙂", LONG, LONG, "x" * 5000, "line\nline\nother line\n"]
