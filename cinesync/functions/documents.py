"""Expressions that shape credits and split them by role for the document fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Roles the document shows, matched exactly; every other role is left out of documents.
DOCUMENT_ROLES = ("director", "actor", "writer")


def credit_key(person_id: Column, person_name: Column, role: Column) -> Column:
    """A credit with a sort flag, so ascending order puts a null role after the others."""
    return F.struct(
        person_id.alias("person_id"), person_name.alias("person_name"),
        role.isNull().alias("role_is_null"), role.alias("person_role"),
    )


def sorted_credits(collected: Column) -> Column:
    """Sort collected credit keys by id, name, then role (null last) and drop the flag."""
    return F.transform(
        F.array_sort(collected),
        lambda c: F.struct(c["person_id"].alias("person_id"), c["person_name"].alias("person_name"),
                           c["person_role"].alias("person_role")),
    )


def names_with_role(persons: Column, role: str) -> Column:
    """Names of the credits whose role is exactly ``role``, in credit order, never deduplicated."""
    return F.transform(F.filter(persons, lambda p: p["person_role"] == F.lit(role)),
                       lambda p: p["person_name"])


def people_with_role(persons: Column, role: str) -> Column:
    """``{id, name}`` of the credits whose role is exactly ``role``, in credit order."""
    return F.transform(
        F.filter(persons, lambda p: p["person_role"] == F.lit(role)),
        lambda p: F.struct(p["person_id"].alias("id"), p["person_name"].alias("name")),
    )


def empty_if_null(arr: Column, element_type: str) -> Column:
    """An empty typed list in place of null, for films with nothing linked."""
    return F.coalesce(arr, F.array().cast(f"array<{element_type}>"))
