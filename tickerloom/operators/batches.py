"""Arrow batch utilities for processing many small groups in one Python call."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.session import register_pickle_by_value

register_pickle_by_value(__name__)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no group spans two batches. Input must be sorted by a non-null ``key``."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = pc.index(combined[key], combined[key][-1]).as_py()
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending
