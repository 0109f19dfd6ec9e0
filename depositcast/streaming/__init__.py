"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a store and returns an unstarted writer, so the caller
chooses the source and the trigger. No job uses a watermark, because sessions can arrive weeks
late and must still be counted.
"""
