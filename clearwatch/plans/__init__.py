"""Jobs that read and write tables: layers, warehouse loads, Gold and checks."""
