"""The directory of an extendible hash index (Fagin, Nievergelt, Pippenger and Strong, 1979)."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, groupby

# At this depth the directory stops doubling and buckets grow instead: 100 TB of data gives 100 MB buckets.
MAX_DEPTH = 20


@dataclass(frozen=True)
class Directory:
    """Maps the first ``depth`` bits of a key to a bucket.

    Buckets are numbered in key order. A bucket whose local depth is below the global depth spans several adjacent slots.
    """

    slots: tuple[int, ...] = (0,)

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits used to select a slot."""
        return len(self.slots).bit_length() - 1

    @property
    def buckets(self) -> int:
        """The number of buckets."""
        return self.slots[-1] + 1

    def grown(
        self, bytes_per_prefix: Mapping[int, int], bits: int, capacity: int
    ) -> "Directory":
        """Return a directory with each bucket split until it fits ``capacity`` or its local depth reaches ``bits``.

        ``bytes_per_prefix`` maps each key prefix of length ``bits`` to the bytes stored under it. The directory
        doubles whenever an overfull bucket spans only one slot.
        """
        cumulative_bytes = [
            0,
            *accumulate(bytes_per_prefix.get(prefix, 0) for prefix in range(2**bits)),
        ]
        slots = self.slots
        while True:
            prefixes_per_slot = 2**bits // len(slots)
            widths = [len(list(run)) for _, run in groupby(slots)]
            overfull = [
                cumulative_bytes[end * prefixes_per_slot]
                - cumulative_bytes[(end - width) * prefixes_per_slot]
                > capacity
                and width * prefixes_per_slot > 1
                for width, end in zip(widths, accumulate(widths))
            ]
            if not any(overfull):
                return Directory(slots)
            if any(
                needs_split and width == 1
                for needs_split, width in zip(overfull, widths)
            ):
                widths = [2 * width for width in widths]
            split_widths = (
                [width // 2] * 2 if needs_split else [width]
                for needs_split, width in zip(overfull, widths)
            )
            widths = [width for parts in split_widths for width in parts]
            slots = tuple(
                bucket for bucket, width in enumerate(widths) for _ in range(width)
            )
