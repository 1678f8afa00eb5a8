"""Building line tables from file contents written inline in tests."""


def lines_df(spark, files: dict[str, list[str]], received: dict[str, str] | None = None):
    """A line table from {source_file: [header, line, ...]}; arrival times default to one per file."""
    rows = []
    for i, (name, lines) in enumerate(sorted(files.items())):
        at = (received or {}).get(name, f"2026-01-01 00:00:{i:02d}")
        rows += [(name, n, text, at) for n, text in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string, received_at string") \
        .selectExpr("source_file", "line_no", "line", "cast(received_at as timestamp) as received_at")
