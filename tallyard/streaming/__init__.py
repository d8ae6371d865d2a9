"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output directory and returns an unstarted
`StreamingJob`, so the caller chooses the source and trigger. Each job also has a matching
`stream_...` function that replays an archived table through it and returns the result.
"""
