"""Where rows come from: folder listings, delivery scans, metadata tables."""
