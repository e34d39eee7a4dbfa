"""Arithmetic on short arrays of doubles, unrolled per element to enable Spark code generation."""


def elementwise_sql(template: str, size: int) -> str:
    """Return SQL for an array built by substituting each index for ``{i}`` in the template."""
    return f"array({', '.join(template.format(i=index) for index in range(size))})"


def sum_terms_sql(template: str, size: int) -> str:
    """Return SQL for a sum built by substituting each index for ``{i}`` in the template."""
    return f"({' + '.join(template.format(i=index) for index in range(size))})"
