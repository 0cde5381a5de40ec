"""Structured Streaming jobs that incrementally update tables as reports arrive.

Reports can arrive years late and must still be processed, so no job uses a watermark. Per-well
state is stored in tables, and each micro-batch reads only the part that it affects.
"""
