"""Nearest-neighbour joins by squared Euclidean distance.

*Queries* have the columns ``space``, ``query`` (a unique key) and ``vector``. *Items* have ``space``,
``item`` and ``vector``, where ``item`` is a struct that identifies the row and serves as the tie-breaker. Only
vectors in the same space are compared. *Hits* have ``query``, ``item``, ``distance`` and ``hit_rank``.

``neighbours`` implements the exact and approximate joins. ``cell_index`` (dense vectors) and ``slot_index`` (sparse
vectors) assign queries and items to cells, ``tiles`` splits cells into tiles of bounded size, and ``kernel``
searches a single tile, using ``bound_tree`` to prune most sparse items.
"""
