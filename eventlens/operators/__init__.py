"""DataFrame operators: generic building blocks and the analyses made from them.

Building blocks: :mod:`dedup` (replay removal), :mod:`windows` (pane-based
sliding and tumbling counts), :mod:`ranking` (top-k), :mod:`sequence`
(chunked order-sensitive scans that split hot keys).  Analyses:
:mod:`traffic`, :mod:`access`, :mod:`ads`, :mod:`marketing`, :mod:`logins`,
:mod:`sensors`, :mod:`text`, :mod:`ingest`, :mod:`merge`.
"""
