import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""

    def build(rows):
        full = [(r[0], r[1], *(r[2:4] if len(r) > 2 else ("en", "web")), len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, COLUMNS)

    return build


@pytest.fixture()
def save(scratch):
    """Writes a table below a fresh root and returns the root."""

    def write(name, frame):
        frame.write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write
