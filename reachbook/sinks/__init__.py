"""Writers for named CSV reports and workbooks."""
