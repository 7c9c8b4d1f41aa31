"""Structured Streaming jobs built from the same operators as the batch queries.

Every job is named (``queryName``) and keeps its position and state in the
checkpoint folder it is given: stopping it and starting it again with the
same folder continues where it stopped; a new folder replays the topic from
the beginning.
"""
