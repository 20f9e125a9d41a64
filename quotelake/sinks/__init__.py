"""Writers for snapshots, manifests and broker messages."""
