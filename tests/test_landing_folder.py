"""Landing folders whose files differ in width, names and quoting; all contents are made up."""

import os
from salesmart.sources.landing import read_inferred_export, read_landing_folder


def write(folder, name, *records):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("\n".join(records) + "\n")


def test_headers_of_any_width_and_odd_file_names(spark, scratch):
    wide = [f"Extra {n}" for n in range(60)]
    write(scratch, "batch 1+2%.csv", ",".join([*wide, "Order.ID", "City"]), "," * 60 + 'w,"a ""b"",\nc"')
    write(scratch, "é/narrow.csv", '"City",Order.ID', "x,n", '"",empty', ",null")
    got = sorted((r.file_name, r.order_id, r.city) for r in read_landing_folder(spark, scratch).collect()
                 if r.city is not None)
    assert got == [("batch 1+2%.csv", "w", 'a "b",\nc'), ("é/narrow.csv", "empty", ""), ("é/narrow.csv", "n", "x")]


def test_rows_with_too_few_or_many_fields_stay(spark, scratch):
    write(scratch, "a.csv", "Order.ID,City,State", "1,a,b", "2", "3,c", '4,d,e,f,"g\nh"', "", ",,", "5,i,j")
    got = sorted((r.order_id or "", r.city, r.state) for r in read_landing_folder(spark, scratch).collect())
    assert got == [("", None, None), ("1", "a", "b"), ("2", None, None), ("3", "c", None), ("4", "d", "e"), ("5", "i", "j")]


def test_exports_may_hold_line_breaks_in_quotes(spark, scratch):
    write(scratch, "x.csv", "a,b", '1,"two\nlines"', "2,c")
    assert [r.a for r in read_inferred_export(spark, scratch, required=None).orderBy("a").collect()] == [1, 2]
