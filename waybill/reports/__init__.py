"""Reports on delivery, customer satisfaction, sales and order pipeline health."""
