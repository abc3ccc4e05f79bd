"""Jobs that catalogue a directory tree of surface photos and classify them with frozen backbones."""
