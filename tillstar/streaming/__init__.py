"""Structured Streaming jobs: incremental enrichment and live reports.

All jobs read folders of files as they arrive, cap micro-batches by a number
of files, keep their progress in a checkpoint folder and stop by themselves
once the available input is drained (``availableNow``). Outputs are written
so that a replayed micro-batch replaces what its first attempt wrote, which
makes stop-and-restart lose and duplicate nothing.
"""
