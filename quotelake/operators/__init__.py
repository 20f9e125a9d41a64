"""DataFrame-to-DataFrame transforms; each works on batch and, where it is stateless, streaming input."""
