"""DuckDB reference queries for the corpus reports expressible in SQL. Tests validate the reports against them."""

from importlib.resources import files

DEFINITIONS = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
    for file in files(__package__).joinpath("sql").iterdir()
}
