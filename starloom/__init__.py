"""starloom: dimensional-warehouse loads as Spark DataFrame jobs.

Extract and clean order-entry data, build calendar and entity dimensions, assign and look up surrogate keys, merge
facts to their grain, keep type-2 history by diffing snapshots, load facts past a watermark and check keys and
constraints. See the README for the layout.
"""

__version__ = "0.1.0"
