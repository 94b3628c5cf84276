"""Graph algorithms over a message feed: reply threads, linked chats and sender reply graphs.

Iterations are implemented as DataFrame joins. Each is materialized to the shared scratch folder,
which truncates the lineage and lets a job survive executor loss.
"""
