"""DataFrame-to-DataFrame transformations.

Most are lazy. Those that reuse an intermediate result compute it eagerly and materialise it in the
shared workspace.
"""
