"""Names, identifiers and distinguishing clauses of licenses, one hand-written rule a line.

A line is ``label: pattern`` over normalised words.  LICENSE stands for either
spelling, and VERSION for an optional "v" or "version" before a number.
"""

from __future__ import annotations

#: Full names; each holds the word "license" or "licence".
NAMES = """
afl-1.1: academic free LICENSE VERSION1 1
afl-1.2: academic free LICENSE VERSION1 2
afl-2.0: academic free LICENSE VERSION2 0
afl-2.1: academic free LICENSE VERSION2 1
afl-3.0: academic free LICENSE VERSION3(?: 0)?
afl: academic free LICENSE
aladdin: aladdin free public LICENSE
apl-1.0: adaptive public LICENSE
apsl-1.0: apple public source LICENSE VERSION1 0
apsl-1.1: apple public source LICENSE VERSION1 1
apsl-1.2: apple public source LICENSE VERSION1 2
apsl-2.0: apple public source LICENSE VERSION2(?: 0)?
apsl: apple public source LICENSE
apple-sample-code: apple sample code LICENSE
beerware: beer ?ware LICENSE
bigscience-rail: bigscience (?:open )?rail LICENSE
bittorrent: bittorrent open source LICENSE
blueoak-1.0.0: blue oak model LICENSE
bsd-2-clause: simplified bsd LICENSE
bsd-2-clause: free ?bsd LICENSE
bsd-2-clause: two clause bsd LICENSE
bsd-3-clause: (?:new|modified|revised) bsd LICENSE
bsd-3-clause: three clause bsd LICENSE
bsd-4-clause: (?:original|old) bsd LICENSE
bsd-0-clause: zero clause bsd LICENSE
busl-1.1: business source LICENSE
cecill-b: cecill b (?:free software )?LICENSE
cecill-c: cecill c (?:free software )?LICENSE
cecill: cecill (?:free software )?LICENSE
clartistic: clarified artistic LICENSE
cnri-python: cnri (?:open source )?(?:python )?LICENSE
commons-clause: commons clause LICENSE
confluent-community: confluent community LICENSE
cpal-1.0: common public attribution LICENSE
cpl-1.0: common public LICENSE
cpol-1.02: code project open LICENSE
cua-opl-1.0: cua office public LICENSE
ecl-1.0: educational community LICENSE VERSION1 0
ecl-2.0: educational community LICENSE VERSION2(?: 0)?
ecl: educational community LICENSE
efl-2.0: eiffel forum LICENSE
elastic-2.0: elastic LICENSE VERSION2(?: 0)?
elastic: elastic LICENSE
entessa: entessa public LICENSE
erlpl-1.1: erlang public LICENSE
etalab-2.0: etalab open LICENSE
eudatagrid: eu datagrid software LICENSE
fair: fair LICENSE
frameworx-1.0: frameworx open LICENSE
freeimage: freeimage public LICENSE
ftl: freetype (?:project )?LICENSE
gfdl-1.1: gnu free documentation LICENSE VERSION1 1
gfdl-1.2: gnu free documentation LICENSE VERSION1 2
gfdl-1.3: gnu free documentation LICENSE VERSION1 3
gfdl: (?:gnu )?free documentation LICENSE
hpnd: historical permission notice and disclaimer LICENSE
icu: icu LICENSE
ijg: independent jpeg group LICENSE
imagemagick: imagemagick LICENSE
info-zip: info zip LICENSE
intel: intel open source LICENSE
interbase-1.0: interbase public LICENSE
ipa: ipa font LICENSE
ipl-1.0: ibm public LICENSE
isc: isc LICENSE
jasper-2.0: jasper LICENSE
json: json LICENSE
lal-1.3: free art LICENSE
llama-2: llama 2 community LICENSE
llama-3: llama 3 community LICENSE
llama-3.1: llama 3 1 community LICENSE
llama-3.2: llama 3 2 community LICENSE
llama-3.3: llama 3 3 community LICENSE
libpng: libpng LICENSE
libtiff: libtiff LICENSE
lpl-1.02: lucent public LICENSE
lppl-1.3c: latex project public LICENSE VERSION1 3c
lppl: latex project public LICENSE
miros: miros LICENSE
mit-0: mit no attribution LICENSE
mit: expat LICENSE
motosoto: motosoto open source LICENSE
ms-lpl: microsoft limited public LICENSE
ms-pl: microsoft public LICENSE
ms-rl: microsoft reciprocal LICENSE
mulanpsl-1.0: mulan permissive software LICENSE VERSION1(?: 0)?
mulanpsl-2.0: mulan permissive software LICENSE VERSION2(?: 0)?
multics: multics LICENSE
nasa-1.3: nasa open source (?:agreement )?LICENSE
naumen: naumen public LICENSE
ncsa: (?:university of illinois )?ncsa (?:open source )?LICENSE
netcdf: netcdf LICENSE
ngpl: nethack general public LICENSE
nokia: nokia open source LICENSE
nosl: netizen open source LICENSE
npl-1.1: netscape public LICENSE
nposl-3.0: non profit open software LICENSE
oclc-2.0: oclc research public LICENSE
odbl: odc open database LICENSE
ogl-uk-1.0: open government LICENSE VERSION1 0
ogl-uk-2.0: open government LICENSE VERSION2 0
ogl-uk-3.0: open government LICENSE VERSION3 0
ogl: open government LICENSE
ogtsl: open group test suite LICENSE
oldap-2.8: openldap public LICENSE VERSION2 8
oldap: openldap public LICENSE
openrail: (?:creativeml )?open ?rail m? ?LICENSE
opl-1.0: open public LICENSE
opubl-1.0: open publication LICENSE
osl-1.0: open software LICENSE VERSION1 0
osl-2.0: open software LICENSE VERSION2 0
osl-2.1: open software LICENSE VERSION2 1
osl-3.0: open software LICENSE VERSION3(?: 0)?
osl: open software LICENSE
parity-7.0.0: parity public LICENSE
php-3.0: php LICENSE VERSION3 0
php-3.01: php LICENSE VERSION3 01
php: php LICENSE
polyform-noncommercial: polyform noncommercial LICENSE
polyform-small-business: polyform small business LICENSE
postgresql: postgresql LICENSE
prosperity-3.0: prosperity public LICENSE
qpl-1.0: q public LICENSE
rpl-1.1: reciprocal public LICENSE VERSION1 1
rpl-1.5: reciprocal public LICENSE VERSION1 5
rpl: reciprocal public LICENSE
rpsl-1.0: realnetworks public source LICENSE
rscpl: ricoh source code public LICENSE
ruby: ruby LICENSE
sgi-b-2.0: sgi free software LICENSE
simpl-2.0: simple public LICENSE
sissl: sun industry standards source LICENSE
sleepycat: sleepycat (?:public )?LICENSE
spl-1.0: sun public LICENSE
sspl-1.0: server side public LICENSE
sugarcrm-1.1.3: sugarcrm public LICENSE
tcl: tcl tk LICENSE
unicode-3.0: unicode LICENSE VERSION3(?: 0)?
unicode: unicode LICENSE
upl-1.0: universal permissive LICENSE
vim: vim LICENSE
vovida-1.0: vovida software LICENSE
w3c: w3c software (?:notice and |and document )?LICENSE
watcom-1.0: sybase open watcom public LICENSE
wxwindows: wxwindows (?:library )?LICENSE
x11: x11 LICENSE
xnet: x net LICENSE
zpl-1.1: zope public LICENSE VERSION1 1
zpl-2.0: zope public LICENSE VERSION2 0
zpl-2.1: zope public LICENSE VERSION2 1
zpl: zope public LICENSE
"""

#: Short identifiers, which count after "license", "license identifier" or "licensed under".
IDENTIFIERS = """
afl-2.1: afl 2 1
afl-3.0: afl 3 0
apsl-2.0: apsl 2 0
artistic-1.0: artistic 1 0
artistic-2: artistic 2 0
beerware: beerware
blueoak-1.0.0: blueoak 1 0 0
bsd-0-clause: 0bsd
bsl-1: bsl 1 0
busl-1.1: busl 1 1
cddl-1.0: cddl 1 0
cddl-1.1: cddl 1 1
cecill-2.1: cecill 2 1
cecill-b: cecill b
cecill-c: cecill c
cpal-1.0: cpal 1 0
cpl-1.0: cpl 1 0
curl: curl
ecl-2.0: ecl 2 0
efl-2.0: efl 2 0
elastic-2.0: elastic 2 0
epl-1: epl 1 0
epl-2: epl 2 0
eupl-1.1: eupl 1 1
eupl-1.2: eupl 1 2
ftl: ftl
gfdl-1.2: gfdl 1 2(?: only| or later)?
gfdl-1.3: gfdl 1 3(?: only| or later)?
hpnd: hpnd
ijg: ijg
ipl-1.0: ipl 1 0
isc: isc
json: json
libpng: libpng 2 0
lppl-1.3c: lppl 1 3c
mit-0: mit 0
ms-pl: ms pl
ms-rl: ms rl
mulanpsl-2.0: mulanpsl 2 0
ncsa: ncsa
odbl: odbl(?: 1 0)?
odc-by: odc by(?: 1 0)?
ofl-1.0: ofl 1 0
ofl-1.1: ofl 1 1
ogl-uk-3.0: ogl uk 3 0
oldap-2.8: oldap 2 8
openssl: openssl
osl-3.0: osl 3 0
pddl: pddl(?: 1 0)?
php-3.01: php 3 01
postgresql: postgresql
psf: psf 2 0
psf: python 2 0
qpl-1.0: qpl 1 0
rpl-1.5: rpl 1 5
sissl: sissl
sspl-1.0: sspl 1 0
unicode-dfs-2016: unicode dfs 2016
unicode-3.0: unicode 3 0
upl-1.0: upl 1 0
w3c: w3c
x11: x11
zlib: zlib
zpl-2.1: zpl 2 1
"""

#: Clauses that only one license has; each holds the word "software".
CLAUSES = """
apache-1.1: this product includes software developed by the apache software foundation
bsd-3-clause: nor the names of its contributors may be used to endorse or promote products derived from this software
bsd-4-clause: all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-2-clause-views: the views and conclusions contained in the software and documentation are those of the authors
bsd-0-clause: permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted the software is provided as is
bsl-1: obtaining a copy of the software and accompanying documentation covered by this LICENSE
commons-clause: the LICENSE does not grant to you the right to sell the software
ftl: portions of this software are copyright .{1,40} the freetype project
ijg: this software is based in part on the work of the independent jpeg group
json: the software shall be used for good not evil
mit-0: permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided as is
ms-pl: this LICENSE governs use of the accompanying software if you use the software you accept this LICENSE
ncsa: permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software without restriction
openssl: this product includes software developed by the openssl project
php: this product includes php software freely available from
postgresql: permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
upl-1.0: any and all copyright rights in the software
w3c: this software or document includes material copied from or derived from
zlib: must not be misrepresented as being the original software
"""


def lines_of(table: str, priority: int, before: str = "") -> list[tuple[str, str, int]]:
    """(label, pattern, priority) of each line, with ``before`` in front of the pattern."""
    return [(label, (before + pattern).replace("VERSION", "(?:v ?|version )?"), priority)
            for label, pattern in (line.split(": ", 1) for line in table.strip().splitlines())]
