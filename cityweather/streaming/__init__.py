"""Keeping the daily statistics current as the station feed arrives.

Exact means and lower medians are kept as value histograms (one count per
group and distinct reading value), a summary that merges by addition. Every
batch writes its output under its own batch id, so a batch replayed after a
failure overwrites what it wrote before instead of counting twice.
"""
