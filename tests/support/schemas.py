"""Support for checking each query's expected output schema."""


def format_schema(df) -> str:
    """Return a DataFrame's column names and types in the format used by ``SCHEMAS``."""
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
