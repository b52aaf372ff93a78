"""Flatten and diff arbitrarily nested item images without a known schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.tagged import (
    TAGGED_VALUE_SCHEMA,
    TEXT_MAP,
    TaggedFields,
    leaf_tag,
    leaf_text,
    members,
    parse_tagged_value,
)
from bindledger.functions.text import parse_number
from bindledger.operators.changes import IMAGE, OLD_IMAGE, RECORD, RECORD_ID

_NODES_DDL = f"array<struct<leaf_path:string,old:{TAGGED_VALUE_SCHEMA},new:{TAGGED_VALUE_SCHEMA}>>"
_LEAVES_DDL = "array<struct<leaf_path:string,old_tag:string,old_value:string,new_tag:string,new_value:string>>"
# Spark copies the accumulator, including all collected leaves, on every iteration, even a no-op. Each image
# therefore starts with a single eight-step loop. Only deeper images continue through three nested loops,
# whose 512 levels exceed the JSON parser's nesting limit.
_NESTED_LOOPS = 3
_STEPS_PER_LOOP = 8


def _diff_members(prefix: Column, old: Column, new: Column) -> Column:
    def diff_member(name: Column, old_value: Column, new_value: Column) -> Column:
        parsed_node = F.struct(
            F.concat(prefix, name),
            parse_tagged_value(old_value),
            parse_tagged_value(new_value),
        )
        return F.when(~old_value.eqNullSafe(new_value), parsed_node)

    return F.array_compact(F.map_values(F.map_zip_with(old, new, diff_member)))


def _has_members(node: Column) -> Column:
    return (
        F.greatest(
            *(F.size(node[side][tag]) for side in ("old", "new") for tag in "ML")
        )
        > 0
    )


def _diff_children(node: Column) -> Column:
    prefix = F.concat(node["leaf_path"], F.lit("."))
    return _diff_members(prefix, members(node["old"]), members(node["new"]))


def _to_leaf_diff(node: Column) -> Column:
    old, new = (
        (leaf_tag(node[side]), leaf_text(node[side])) for side in ("old", "new")
    )
    is_unchanged = old[0].eqNullSafe(new[0]) & old[1].eqNullSafe(new[1])
    return F.when(~is_unchanged, F.struct(node["leaf_path"], *old, *new))


def _build_traversal_state(pending_nodes: Column, leaves: Column) -> Column:
    return F.struct(pending_nodes, leaves).cast(
        f"struct<level:{_NODES_DDL},leaves:{_LEAVES_DDL}>"
    )


def _traverse_level(walk: Column) -> Column:
    leaf_diffs = F.array_compact(F.transform(walk["level"], _to_leaf_diff)).cast(
        _LEAVES_DDL
    )
    child_nodes = F.flatten(
        F.transform(F.filter(walk["level"], _has_members), _diff_children)
    )
    return _build_traversal_state(child_nodes, F.concat(walk["leaves"], leaf_diffs))


def _has_pending_nodes(walk: Column) -> Column:
    return F.size(walk["level"]) > 0


def _repeat_step(step: Callable[[Column], Column]) -> Callable[[Column], Column]:
    def step_if_pending(walk: Column, _: Column) -> Column:
        return F.when(_has_pending_nodes(walk), step(walk)).otherwise(walk)

    return lambda walk: F.aggregate(
        F.array_repeat(F.lit(0), _STEPS_PER_LOOP), walk, step_if_pending
    )


def diff_leaves(old: Column, new: Column) -> Column:
    """Return the leaves that differ between two tagged attribute maps, with old and new tags and values.

    Both maps are traversed together, breadth-first within each row. Identical subtrees are skipped.
    """
    traverse_shallow = traverse_deep = _repeat_step(_traverse_level)
    for _ in range(_NESTED_LOOPS - 1):
        traverse_deep = _repeat_step(traverse_deep)
    max_depth = _STEPS_PER_LOOP + _STEPS_PER_LOOP**_NESTED_LOOPS
    depth_error = F.raise_error(f"An image is nested over {max_depth} levels deep.")
    states = F.array(
        traverse_shallow(
            _build_traversal_state(_diff_members(F.lit(""), old, new), F.array())
        )
    )
    states = F.transform(
        states,
        lambda walk: F.when(_has_pending_nodes(walk), traverse_deep(walk)).otherwise(
            walk
        ),
    )
    return F.transform(
        states,
        lambda walk: F.when(_has_pending_nodes(walk), depth_error).otherwise(
            walk["leaves"]
        ),
    )[0]


def _parse_attributes(image: TaggedFields) -> Column:
    return F.from_json(F.get_json_object("record_text", image.path), TEXT_MAP)


def flatten_images(records_df: DataFrame) -> DataFrame:
    """Flatten each record's new image to one row per leaf, with its path, tag and typed value."""
    leaves = diff_leaves(F.create_map().cast(TEXT_MAP), _parse_attributes(IMAGE))
    tag, text = F.col("new_tag"), F.col("new_value")
    return records_df.select(*RECORD_ID, F.inline(leaves)).select(
        *RECORD_ID,
        "leaf_path",
        tag.alias("tag"),
        F.when(tag == "S", text).alias("text_value"),
        F.when(tag == "N", parse_number(text)).alias("number_value"),
        F.when(tag == "BOOL", text.try_cast("boolean")).alias("bool_value"),
    )


def diff_images(records_df: DataFrame) -> DataFrame:
    """Return one row per added, removed or changed leaf for MODIFY records that have both images."""
    leaves = diff_leaves(_parse_attributes(OLD_IMAGE), _parse_attributes(IMAGE))
    return records_df.where(RECORD.text("eventName") == "MODIFY").select(
        *RECORD_ID, F.inline(leaves)
    )
