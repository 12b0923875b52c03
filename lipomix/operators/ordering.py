"""Row numbers, running totals and moving averages without sorting a group in one task.

A window sends each of its partitions to a single task. Here the sort order is instead cut into
blocks at sampled keys. Each block is scanned by its own window, and a small table of block totals
carries the running values from one block into the next.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    min_by,
    pmod,
    sort_array,
    to_json,
)
from pyspark.sql.types import ArrayType

from lipomix.operators.joins import join_on
from lipomix.operators.sizing import shuffle_partitions

BLOCKS_PER_PARTITION = 8
MAX_BLOCKS = 65_536
PAGE_ROWS = 4096


def running_totals(
    df: DataFrame,
    order: Sequence[str],
    *,
    group: Sequence[str] = (),
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima over each group's rows, in rising ``order`` with nulls first.

    ``sums`` and ``maxima`` map new column names to SQL expressions. Each ``name`` covers the rows
    up to and including the current one; ``name_total`` covers the whole group. ``order`` should
    identify a row within its group, because rows that tie cannot be spread over blocks.

    The sample and the block totals each scan their few columns of ``df`` again. That is cheap for
    a stored table; write the result of a join or aggregation first.
    """
    measures = {name: ("sum", value) for name, value in (sums or {}).items()}
    measures |= {name: ("max", value) for name, value in (maxima or {}).items()}
    blocks = assign_range_blocks(df, [*group, *order])
    cell = [*group, "_block"]

    # These windows see one row per block of a group; without groups, all blocks are one. Only the
    # groups that cross a cut need a carry, so the broadcast has at most two rows per block.
    across = f"PARTITION BY {', '.join(group) or '_block >= 0'}"
    earlier = (
        f"{across} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    carries = (
        blocks.groupBy(cell)
        .agg(
            *[
                expr(f"{fn}({value}) AS {name}")
                for name, (fn, value) in measures.items()
            ]
        )
        .selectExpr(
            *cell,
            f"count(1) OVER ({across}) AS _n_blocks",
            *[
                f"{fn}({name}) OVER ({earlier}) AS _{name}_in"
                for name, (fn, _) in measures.items()
            ],
            *[
                f"{fn}({name}) OVER ({across}) AS _{name}_all"
                for name, (fn, _) in measures.items()
            ],
        )
        .filter("_n_blocks > 1")
    )

    within = f"PARTITION BY {', '.join(cell)}"
    so_far = f"{within} ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    local, results = [], []
    for name, (fn, value) in measures.items():
        local += [
            f"{fn}({value}) OVER ({so_far}) AS _{name}",
            f"{fn}({value}) OVER ({within}) AS _{name}_block",
        ]
        carried = (
            "_{0} + coalesce(_{0}_in, 0)" if fn == "sum" else "greatest(_{0}, _{0}_in)"
        )
        results += [
            f"{carried.format(name)} AS {name}",
            f"coalesce(_{name}_all, _{name}_block) AS {name}_total",
        ]
    scanned = blocks.selectExpr("*", *local)
    joined = join_on(scanned, broadcast(carries), cell, "left", match_nulls=True)
    return joined.selectExpr(*df.columns, *results)


def add_row_numbers(
    df: DataFrame, order: Sequence[str], name: str, group: Sequence[str] = ()
) -> DataFrame:
    """Add ``name``, the row's place in its group from 1, and ``name_total``, the group's size."""
    return running_totals(df, order, group=group, sums={name: "1"})


def moving_average(
    df: DataFrame, position: str, value: str, width: int, name: str
) -> DataFrame:
    """Add the mean of the non-null ``value`` over each row and the ``width`` - 1 before it.

    ``position`` numbers the rows without gaps. They are windowed page by page, and the last rows
    of each page are lent to the next one.
    """
    page_rows = max(PAGE_ROWS, width)
    own_page = f"{position} DIV {page_rows}"
    last_page = f"({position} + {width - 1}) DIV {page_rows}"
    trailing = Window.partitionBy("_page").orderBy(position).rowsBetween(1 - width, 0)
    return (
        df.selectExpr("*", f"explode(sequence({own_page}, {last_page})) AS _page")
        .withColumn(name, avg(value).over(trailing))
        .filter(f"_page = {own_page}")
        .drop("_page")
    )


def assign_range_blocks(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``_block``, which never falls as the key rises.

    The cuts are a sample of keys, one per hash bucket, fixed as a literal. Unlike the partition
    ids of a range shuffle, the blocks are therefore the same each time the plan is evaluated.
    """
    fields = ", ".join(f"{part} AS k{i}" for i, part in enumerate(key))
    keyed = df.selectExpr("*", f"struct({fields}) AS _key")
    n_cuts = min(BLOCKS_PER_PARTITION * shuffle_partitions(df), MAX_BLOCKS) - 1
    sample = (
        keyed.selectExpr("_key", "xxhash64(_key) AS ticket")
        .groupBy(pmod("ticket", n_cuts))
        .agg(to_json(min_by("_key", "ticket")).alias("cut"))
        .collect()
    )
    text = f"[{','.join(row.cut for row in sample)}]"
    key_type = keyed.schema["_key"].dataType
    cuts = sort_array(from_json(lit(text), ArrayType(key_type)))

    # Binary search for the number of cuts at or below the key. Comparing field by field is several
    # times faster than comparing structs.
    def advance(block: Column, step: Column) -> Column:
        further = block.bitwiseOR(step)
        passed = lit(True)
        for field in reversed(key_type.names):
            cut = get(cuts[field], further - 1)
            own = col(f"_key.{field}")
            passed = _if(cut.eqNullSafe(own), passed, coalesce(cut < own, cut.isNull()))
        return _if((further <= len(sample)) & passed, further, block)

    steps = lit([2**bit for bit in reversed(range(n_cuts.bit_length()))])
    return keyed.withColumn("_block", aggregate(steps, lit(0), advance)).drop("_key")


def _if(condition: Column, then: Column, otherwise: Column) -> Column:
    return call_function("if", condition, then, otherwise)
